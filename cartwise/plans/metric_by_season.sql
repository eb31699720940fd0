with d as (
  select customer, cast("timestamp" as date) as day, "transaction", billing
  from basket_lines where customer is not null and "timestamp" is not null),
lb as (
  select s.season, d.customer, max(d.day) as last_day
  from d join seasons s on d.day >= s.lookback_start and d.day < s.cutoff group by 1, 2),
hz as (
  select s.season, d.customer, min(d.day) as first_day
  from d join seasons s on d.day >= s.cutoff and d.day < s.horizon_end group by 1, 2),
gaps as (
  select lb.season, lb.customer, lb.last_day, hz.first_day, cast(hz.first_day - lb.last_day as integer) as next_day
  from lb left join hz on hz.season = lb.season and hz.customer = lb.customer), r as (select distinct regexp_replace(customer, '^\s+|\s+$', '', 'g') as customer from roster
            where regexp_replace(customer, '^\s+|\s+$', '', 'g') <> ''), cohort as (
  select customer from gaps where season in (2016, 2017) and next_day is not null
  group by customer having count(distinct season) = 2
  intersect select customer from r), rfm_raw as (
  select s.season, d.customer, max(d.day) as last_day, count(distinct d."transaction") as frequency,
         coalesce(sum(d.billing), 0)::double as billing
  from d join seasons s on d.day >= s.lookback_start and d.day < s.cutoff group by 1, 2),
rfm as (
  select season, customer, cast(max(last_day) over (partition by season) - last_day as integer) as recency,
         frequency, billing
  from rfm_raw)
select c.customer,
       r16.recency as recency_2016, r17.recency as recency_2017, r18.recency as recency_2018,
       r16.frequency as frequency_2016, r17.frequency as frequency_2017, r18.frequency as frequency_2018,
       r16.billing as billing_2016, r17.billing as billing_2017, r18.billing as billing_2018
from cohort c
join rfm r16 on r16.customer = c.customer and r16.season = 2016
join rfm r17 on r17.customer = c.customer and r17.season = 2017
join rfm r18 on r18.customer = c.customer and r18.season = 2018
