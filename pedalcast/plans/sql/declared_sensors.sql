-- The magnitudes that the register marks for each station.
SELECT DISTINCT codigo_corto AS station, right(sensor, 2)::INT AS magnitud
FROM stations UNPIVOT (mark FOR sensor IN (vv_81, dv_82, t_83, hr_86, pb_87, rs_88, p_89))
WHERE trim(mark, E' \t\n\x0b\f\r') IN ('X', 'x')
