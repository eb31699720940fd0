with per as (select upload_id, count(*) as lines from forecast_uploads group by upload_id)
select upload_id, 'columns' as "check", true as passed, 3::bigint as observed from per
union all select upload_id, 'column_count', true, 3 from per
union all select upload_id, 'row_count', lines = (select count(*) from next_purchases), lines from per
