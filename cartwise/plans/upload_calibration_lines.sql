with u as (
  select upload_id, model, uploaded_at, line_no, trim(customer) as customer,
         cast(try_strptime(split_part(trim(date), 'T', 1), '%Y-%m-%d') as date) as date,
         case when regexp_full_match(trim(billing), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              then try_cast(trim(billing) as double) end as billing
  from forecast_uploads), t as (select customer, cast(date as date) as day, billing from next_purchases),
files as (select distinct upload_id from u),
pairs as (
  select u.upload_id, (t.day - date '2018-11-01')::double as x, (u.date - date '2018-11-01')::double as y
  from u join t on u.customer = t.customer where t.day is not null and u.date is not null),
l as (
  select upload_id, count(*) as n, regr_slope(y, x) as slope, regr_intercept(y, x) as intercept, var_pop(x) as vx
  from pairs group by upload_id)
select files.upload_id, coalesce(l.n, 0) as n,
       case when l.n >= 2 and l.vx > 0 then l.slope end as slope,
       case when l.n >= 2 and l.vx > 0 then l.intercept end as intercept
from files left join l on l.upload_id = files.upload_id
