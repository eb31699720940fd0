with u as (
  select upload_id, model, uploaded_at, line_no, trim(customer) as customer,
         cast(try_strptime(split_part(trim(date), 'T', 1), '%Y-%m-%d') as date) as date,
         case when regexp_full_match(trim(billing), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              then try_cast(trim(billing) as double) end as billing
  from forecast_uploads),
ids as (select distinct upload_id from forecast_uploads order by upload_id limit 2),
a as (select * from u where upload_id = (select min(upload_id) from ids)),
b as (select * from u where upload_id = (select max(upload_id) from ids)),
h as (select count(*) filter (where a.date = b.date and abs(a.billing - b.billing) <= 10) as hits
      from a join b on a.line_no = b.line_no)
select hits, (select count(*) from a) as n, round_even(hits::double / (select count(*) from a), 2) as accuracy from h
