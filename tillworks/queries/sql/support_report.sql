select dimension, dimension_value, count(*) as tickets, avg(is_resolved::int) as resolved_rate,
    avg(was_reopened::int) as reopen_rate, avg(hours_to_resolve) as avg_hours_to_resolve
from (
    select *, unnest(['overall', 'team', 'category', 'priority']) as dimension,
        unnest(['all', team, category, priority]) as dimension_value
    from ${support_ticket_facts}
)
where dimension_value is not null
group by all
