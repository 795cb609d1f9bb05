SELECT DISTINCT id_platce FROM payer_journal
