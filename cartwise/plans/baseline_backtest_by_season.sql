with b as (
  select customer, "transaction", "timestamp", cast("timestamp" as date) as day,
         coalesce(sum(billing), 0)::double as billing
  from basket_lines where customer is not null and "timestamp" is not null
  group by customer, "transaction", "timestamp"),
s as (select season, cutoff from seasons where season in (2016, 2017)),
hist as (
  select s.season, s.cutoff, b.*,
         b.day - lag(b.day) over (partition by s.season, b.customer order by b."timestamp", b."transaction") as gap
  from s join b on b.day <= s.cutoff),
f as (
  select season, customer,
         greatest(coalesce(max(day) + cast(round_even(avg(gap), 0) as integer), max(cutoff) + 1), max(cutoff) + 1) as date,
         avg(billing) as billing
  from hist group by season, customer),
t as (
  select season, customer, day, billing from (
    select s.season, b.*, row_number() over (partition by s.season, b.customer order by b."timestamp", b."transaction") as rn
    from s join b on b.day > s.cutoff) where rn = 1)
select t.season, count(*) filter (where f.date = t.day and abs(f.billing - t.billing) <= 10) as hits,
       count(*) as n,
       (count(*) filter (where f.date = t.day and abs(f.billing - t.billing) <= 10))::double / count(*) as score
from t left join f on f.season = t.season and f.customer = t.customer
group by t.season
