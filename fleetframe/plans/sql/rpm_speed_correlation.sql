SELECT vin, count(*) AS pairs, corr(rpm, speed_kmh) AS correlation, regr_slope(rpm, speed_kmh) AS slope,
       regr_intercept(rpm, speed_kmh) AS intercept
FROM readings WHERE speed_kmh BETWEEN 0 AND 180 AND rpm BETWEEN 700 AND 7000
GROUP BY vin HAVING count(*) >= 30 AND count(DISTINCT abs(speed_kmh)) > 1 AND count(DISTINCT rpm) > 1
