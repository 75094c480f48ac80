select id as address_id, customer_id, address_type, line1 as address_line1, city, region,
    nullif(postal_code, '') as postal_code, country_code, is_default
from (select id, address.* from raw_records where kind = 'address')
qualify id = min(id) over (partition by customer_id, address_type, line1)
