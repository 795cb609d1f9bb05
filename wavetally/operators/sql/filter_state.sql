SELECT * FROM payer_journal WHERE stav = 'storno'
