select regexp_replace(customer, '^\s+|\s+$', '', 'g') as customer from roster
where regexp_replace(customer, '^\s+|\s+$', '', 'g') <> ''
