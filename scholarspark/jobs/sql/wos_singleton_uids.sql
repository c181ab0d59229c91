-- Records whose UID occurs exactly once.
SELECT UID, any_value(static_data.summary.pub_info._pubyear) AS year
FROM wos_records GROUP BY UID HAVING count(*) = 1
