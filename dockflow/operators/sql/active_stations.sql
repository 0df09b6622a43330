SELECT * FROM stations WHERE status = 'Active'
