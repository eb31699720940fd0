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
  from lb left join hz on hz.season = lb.season and hz.customer = lb.customer)
select * from gaps
