-- Each line of the order feed, and whether it is valid.
with parsed as (
    select *, case when json_valid(line) then line::json end as doc
    from raw_landing
    where target in ('orders', 'items')
)
select line_id, batch_id, target, doc, doc ->> 'id' as id,
    coalesce(
        json_type(doc, 'id') = 'VARCHAR' and (doc ->> 'id') <> '' and (
            target = 'items'
            or regexp_full_match(doc ->> 'ordered_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            and try_strptime(doc ->> 'ordered_at', '%Y-%m-%dT%H:%M:%S') is not null
            and not exists (
                select 1 from (values ('subtotal'), ('tax_paid'), ('order_total')) amounts(field)
                where json_type(doc, field) <> 'NULL' and (
                    json_type(doc, field) not in ('BIGINT', 'UBIGINT')
                    or try_cast(doc ->> field as bigint) is null
                )
            )
        ),
        false
    ) as is_valid
from parsed
