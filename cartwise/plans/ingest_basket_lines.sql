select "transaction", customer, chain, shop, seller, "timestamp", product, quantity, billing, min(loaded_at) as loaded_at
from basket_lines
where customer is not null and "timestamp" is not null and product is not null and billing is not null
group by "transaction", customer, chain, shop, seller, "timestamp", product, quantity, billing
