SELECT CASE grouping(distrito, hora) WHEN 0 THEN 'district_hour' WHEN 1 THEN 'district'
                                     WHEN 2 THEN 'hour' ELSE 'all' END AS level,
       distrito, hora,
       count(*) AS accidents,
       count(*) FILTER (accidente_grave = 1) AS severe,
       severe / accidents AS severe_share
FROM study_accidents
GROUP BY CUBE (distrito, hora)
HAVING count(*) > 0
