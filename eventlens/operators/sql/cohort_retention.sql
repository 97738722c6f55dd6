-- uses: decoded_messages
-- Users first seen in a week who come back in each later week.
, weekly AS (
    SELECT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week, coalesce(sum(amount_usd) FILTER (WHERE event_type = 'purchase'), 0) AS spent
    FROM events WHERE event_type IN ('pageview', 'purchase') AND user_id IS NOT NULL GROUP BY ALL
)
, cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weekly GROUP BY ALL)
, sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS rate, sum(spent) AS spent_usd
FROM weekly JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
