with changes as (
    select * from raw_extracts
    where kind = 'product' and warehouse_id = ''
    window copies as (partition by entity_id order by extracted_at)
    qualify row_number() over copies = 1
        or name is distinct from lag(name) over copies
        or type is distinct from lag(type) over copies
        or price is distinct from lag(price) over copies
        or description is distinct from lag(description) over copies
)
select entity_id as product_id, name as product_name, type as product_type,
    description as product_description, (price * 0.01)::decimal(16, 2) as product_price,
    extracted_at as valid_from,
    lead(extracted_at) over (partition by entity_id order by extracted_at) as valid_to
from changes
