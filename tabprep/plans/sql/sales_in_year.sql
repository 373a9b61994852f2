-- All sales dated in 2017, repeats included.
SELECT id, parcelid, logerror, transactiondate, loaded_at
FROM predictions
WHERE transactiondate >= DATE '2017-01-01' AND transactiondate < DATE '2018-01-01'
