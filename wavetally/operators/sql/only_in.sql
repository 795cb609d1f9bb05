SELECT a.* FROM detail_old a ANTI JOIN detail_new b ON a.platce_id IS NOT DISTINCT FROM b.platce_id
