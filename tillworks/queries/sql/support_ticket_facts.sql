select t.id as ticket_id, t.category, priority, status, nullif(t.agent_id, '') as agent_id,
    a.agent.name as agent_name, a.agent.team as team, coalesce(len(messages), 0) as message_count,
    (select count(*) from unnest(messages) u(m) where m.sender_type = 'customer')
        as customer_message_count,
    (select count(*) from unnest(messages) u(m) where m.sender_type = 'agent')
        as agent_message_count,
    (select count(*) from unnest(event_log) u(e) where e.event_type = 'reopened') as reopen_count,
    date_sub('hour', created_at, resolved_at) as hours_to_resolve,
    coalesce(t.agent_id, '') <> '' as is_assigned,
    exists (select 1 from unnest(event_log) u(e) where e.event_type = 'reopened') as was_reopened,
    status in ('resolved', 'closed') as is_resolved
from (select id, ticket.* from raw_records where kind = 'ticket') t
left join raw_lookups a on a.kind = 'agent' and a.id = nullif(t.agent_id, '')
