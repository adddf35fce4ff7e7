SELECT source, count(*) AS headline_count,
       count(*) FILTER (headline ILIKE 'breaking%') AS n_breaking,
       count(*) FILTER (headline ILIKE 'urgent%') AS n_urgent,
       count(*) FILTER (headline ILIKE 'developing%') AS n_developing,
       count(*) FILTER (headline ILIKE 'exclusive%') AS n_exclusive,
       (n_breaking + n_urgent + n_developing + n_exclusive) / headline_count AS marked_share
FROM stored GROUP BY source
