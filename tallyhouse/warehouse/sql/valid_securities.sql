SELECT * FROM kept_securities WHERE dq_status = 'VALID'
