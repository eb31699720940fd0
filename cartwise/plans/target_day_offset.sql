select customer, billing, (select min(cast(date as date)) from next_purchases) as origin,
       cast(cast(date as date) - (select min(cast(date as date)) from next_purchases) as integer) as label
from next_purchases
