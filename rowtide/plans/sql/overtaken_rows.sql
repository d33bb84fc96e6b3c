SELECT collection, _id,
       last(lsn ORDER BY seq) AS applied_lsn,
       last(cdc_changed ORDER BY seq) AS applied_change,
       max(lsn) AS newest_lsn,
       last(cdc_changed ORDER BY lsn NULLS FIRST, seq) AS newest_change
FROM changes GROUP BY collection, _id HAVING applied_lsn < newest_lsn
