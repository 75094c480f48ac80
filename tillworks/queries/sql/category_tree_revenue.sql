with recursive subtrees(root, member) as (
    select id, id from raw_lookups where kind = 'category'
    union
    select root, child.id
    from subtrees
    join raw_lookups child
        on child.kind = 'category' and nullif(child.category.parent_category_id, '') = member
),
listed as (
    select distinct root, sku from subtrees join raw_products on list_contains(category_ids, member)
)
select root as category_id, subtree_categories, count(distinct l.sku) as product_count,
    count(i.id) as units_sold, (coalesce(sum(price), 0) * 0.01)::decimal(16, 2) as revenue
from (select root, count(*) as subtree_categories from subtrees group by root)
left join listed l using (root)
left join ${_items} i on i.sku = l.sku
group by all
