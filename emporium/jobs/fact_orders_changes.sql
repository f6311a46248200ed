-- Order facts that the next delivery removes and adds.
(SELECT *, 'removed' AS change FROM (SELECT * FROM {{fact_orders}} EXCEPT ALL SELECT * FROM {{apply_next_delivery}}))
UNION ALL
(SELECT *, 'added' AS change FROM (SELECT * FROM {{apply_next_delivery}} EXCEPT ALL SELECT * FROM {{fact_orders}}))
