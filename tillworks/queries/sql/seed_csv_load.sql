with split as (
    select list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field like '"%', replace(field[2:-2], '""', '"'), field), '')
    ) as f
    from raw_landing
    where target = 'customer_addresses'
        and line
            <> 'id,customer_id,address_type,line1,city,region,postal_code,country_code,is_default'
        and regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9}')
)
select f[1] as id, f[2] as customer_id, f[3] as address_type, f[4] as line1, f[5] as city,
    f[6] as region, f[7] as postal_code, f[8] as country_code, lower(f[9]) = 'true' as is_default
from split
where f[1] is not null and coalesce(lower(f[9]) in ('true', 'false'), true)
