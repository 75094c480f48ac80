with members as (
    select customer, min(month) as cohort_month,
        count(*) over (partition by min(month)) as cohort_size
    from ${_orders}
    where customer is not null
    group by customer
)
select cohort_month, date_diff('month', cohort_month, month)::int as month_index,
    count(distinct customer) as retained_customers, cohort_size,
    (round(10000 * count(distinct customer) / cohort_size) / 10000)::decimal(16, 4)
        as retention_rate
from members
join ${_orders} using (customer)
group by cohort_month, month_index, cohort_size
