-- uses: orders_obt
SELECT count(*) FILTER ((has_review = 1) = (review_score IS NULL)) AS has_review_mismatch,
    count(*) FILTER (delivery_status = 'OnTime' AND delay_days > 0) AS ontime_but_positive_delay,
    count(*) FILTER (delivery_status LIKE 'Late%' AND delay_days <= 0)
        AS late_but_non_positive_delay
FROM orders_obt
