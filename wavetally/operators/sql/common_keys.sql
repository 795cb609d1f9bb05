SELECT platce_id FROM detail_old WHERE platce_id IS NOT NULL
INTERSECT
SELECT platce_id FROM detail_new
