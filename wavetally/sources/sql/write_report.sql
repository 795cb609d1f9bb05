SELECT * FROM detail_old
