SELECT * FROM refresh_history ORDER BY id DESC LIMIT 1
