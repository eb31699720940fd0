with months as (
    select distinct customer, date_trunc('month', "timestamp")::date as month
    from basket_lines
    where customer is not null and "timestamp" >= timestamp '2016-01-01'
),
firsts as (select customer, min(month) as cohort from months group by customer),
cohorts as (select cohort, count(*) as n_customers from firsts group by cohort),
calendar as (
    select cohort, n_customers, unnest(range(0, datediff('month', cohort, (select max(month) from months)) + 1)) as months_since
    from cohorts
),
active as (
    select cohort, datediff('month', cohort, month) as months_since, count(*) as n
    from months join firsts using (customer)
    group by all
)
select cohort, months_since::int as months_since, n_customers, coalesce(n, 0) as n_active, coalesce(n, 0) / n_customers as retention
from calendar left join active using (cohort, months_since)
