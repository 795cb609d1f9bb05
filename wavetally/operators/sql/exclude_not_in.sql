SELECT * FROM service_snapshots s
WHERE platce_id NOT IN (
    SELECT id_platce FROM payer_journal j WHERE j.wave_id = s.wave_id AND stav = 'storno'
)
