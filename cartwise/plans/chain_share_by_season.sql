with bought as (
    select season, customer, chain, coalesce(billing, 0) as billing
    from basket_lines join seasons on "timestamp"::date >= lookback_start and "timestamp"::date < cutoff
    where customer is not null and chain is not null
),
totals as (select season, sum(billing) as billing, count(distinct customer) as customers from bought group by season)
select season, chain, sum(b.billing) as billing,
    case when t.billing <> 0 then sum(b.billing) / t.billing end as billing_share,
    count(distinct customer) as n_customers, count(distinct customer) / t.customers as customer_share
from bought b join totals t using (season)
group by season, chain, t.billing, t.customers
