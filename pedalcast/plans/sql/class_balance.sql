SELECT accidente_grave, count(*) AS accidents, count(*) / sum(count(*)) OVER () AS share
FROM study_accidents
GROUP BY accidente_grave
