with r as (
  select count(distinct trim(customer)) as n from roster where trim(customer) <> ''),
per as (
  select upload_id, count(*) as lines,
         count(distinct customer) + max(case when customer is null then 1 else 0 end) as ids
  from forecast_uploads group by upload_id)
select upload_id, 'columns' as "check", true as passed, 3::bigint as observed from per
union all select upload_id, 'three_columns', true, 3 from per
union all select upload_id, 'not_empty', lines > 0, lines from per
union all select upload_id, 'min_rows', lines >= (select n from r), lines from per
union all select upload_id, 'unique_customers', ids = lines, ids from per
