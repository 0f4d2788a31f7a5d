SELECT * FROM branches WHERE sys_deleted_flg = 0
