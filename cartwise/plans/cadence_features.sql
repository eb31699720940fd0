with days as (
  select distinct s.season, l.customer, cast(l."timestamp" as date) as date
  from basket_lines l join seasons s
    on cast(l."timestamp" as date) >= s.lookback_start and cast(l."timestamp" as date) < s.cutoff
  where l.customer is not null and l."timestamp" is not null),
spans as (
  select *,
    date - lag(date, 1) over w as d1, date - lag(date, 2) over w as d2, date - lag(date, 3) over w as d3,
    date - lag(date, 4) over w as d4, date - lag(date, 5) over w as d5, date - lag(date, 6) over w as d6,
    row_number() over (partition by season, customer order by date desc) as rn,
    count(*) over (partition by season, customer) as n_days
  from days window w as (partition by season, customer order by date)),
stats as (select season, customer, avg(d1)::double as gap_mean, stddev_samp(d1)::double as gap_std from spans group by 1, 2)
select s.season, s.customer, s.date, cast(d1 as integer) as d1, cast(d2 as integer) as d2, cast(d3 as integer) as d3,
       cast(d4 as integer) as d4, cast(d5 as integer) as d5, cast(d6 as integer) as d6, st.gap_mean, st.gap_std
from spans s join stats st on st.season = s.season and st.customer = s.customer
where s.rn = 1 and s.n_days >= 7
