with copies as (
    select * from raw_extracts
    where kind = 'account' and warehouse_id = '' and updated_at is not null
)
select entity_id as account_id, nullif(customer_id, '') as customer_id, email as account_email,
    account_status, account_type, updated_at as valid_from,
    lead(updated_at) over (partition by entity_id order by updated_at) as valid_to
from copies c
where not exists (
    select 1 from copies earlier
    where earlier.entity_id = c.entity_id
        and earlier.extracted_at < c.extracted_at
        and earlier.updated_at >= c.updated_at
)
