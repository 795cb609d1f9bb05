SELECT * EXCLUDE (report_id, report_date, zavaznost, pocet_dalsich) FROM detail_old
