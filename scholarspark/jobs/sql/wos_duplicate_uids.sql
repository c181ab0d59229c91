-- UIDs present in more than one row.
SELECT UID, count(*) AS copies FROM wos_records GROUP BY UID HAVING count(*) > 1
