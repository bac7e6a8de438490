WITH converted AS (
    SELECT raw, try_cast(vendorid AS int) AS vendor, try_cast(pulocationid AS int) AS origin,
        try_cast(dolocationid AS int) AS destination,
        if(passenger_count % 1 = 0, try_cast(passenger_count AS bigint), NULL) AS passengers,
        if(ratecodeid % 1 = 0, try_cast(ratecodeid AS bigint), NULL) AS rate,
        if(payment_type % 1 = 0, try_cast(payment_type AS bigint), NULL) AS payment
    FROM landing_trips AS raw
)
SELECT raw.* REPLACE (vendor AS vendorid, passengers AS passenger_count, rate AS ratecodeid,
        origin AS pulocationid, destination AS dolocationid, payment AS payment_type),
    concat_ws(',',
        if(vendor IS NULL AND raw.vendorid IS NOT NULL, 'vendorid', NULL),
        if(passengers IS NULL AND raw.passenger_count IS NOT NULL, 'passenger_count', NULL),
        if(rate IS NULL AND raw.ratecodeid IS NOT NULL, 'ratecodeid', NULL),
        if(origin IS NULL AND raw.pulocationid IS NOT NULL, 'pulocationid', NULL),
        if(destination IS NULL AND raw.dolocationid IS NOT NULL, 'dolocationid', NULL),
        if(payment IS NULL AND raw.payment_type IS NOT NULL, 'payment_type', NULL)
    ) AS unfit_columns
FROM converted
