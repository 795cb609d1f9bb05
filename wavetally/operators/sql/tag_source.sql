SELECT *, 'detail_old' AS Zdroj FROM detail_old
