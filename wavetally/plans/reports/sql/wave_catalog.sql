SELECT id, description FROM migration_waves ORDER BY id
