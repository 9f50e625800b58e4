SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
       max(count(*)) OVER (PARTITION BY cohort_month) AS cohort_users, count(*) AS active_users,
       active_users / cohort_users AS retention
FROM (
    SELECT active_month, min(active_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM (
        SELECT DISTINCT user_id, date_trunc('month', DATE '1970-01-01' + (rated_at // 86400)::INT)::DATE AS active_month
        FROM valid_ratings
    )
)
GROUP BY cohort_month, active_month
