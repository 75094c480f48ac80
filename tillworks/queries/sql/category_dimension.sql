with categories as (
    select id, category.name as name, nullif(category.parent_category_id, '') as parent
    from raw_lookups
    where kind = 'category'
)
select c.id as category_id, c.name as category_name, c.parent as parent_category_id,
    p.name as parent_category_name, c.parent is null as is_top_level,
    c.parent is not null and p.id is null as has_orphaned_parent,
    (select count(*) from raw_products where list_contains(category_ids, c.id)) as product_count
from categories c
left join categories p on p.id = c.parent
