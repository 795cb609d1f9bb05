SELECT id_platce AS platce_id, wave_id, report_date, stav FROM payer_journal
