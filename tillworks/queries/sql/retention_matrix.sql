select *
from (
    select cohort_month, cohort_size, 'month_' || month_index as later, retention_rate
    from ${retention_cohorts}
)
pivot (
    max(retention_rate) for later in (
        'month_1', 'month_2', 'month_3', 'month_4', 'month_5', 'month_6',
        'month_7', 'month_8', 'month_9', 'month_10', 'month_11', 'month_12'
    )
)
