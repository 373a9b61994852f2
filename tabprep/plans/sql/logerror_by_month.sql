-- Sales (each id once), mean and mean absolute logerror per transaction month.
WITH s AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions)
SELECT date_trunc('month', transactiondate)::DATE AS month, count(*) AS num_sales,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror
FROM s GROUP BY ALL
