SELECT policy_name, resource_id, minute + INTERVAL 1 MINUTE AS window_end,
       count(*)::INT AS conditions_firing
FROM condition_minutes
WHERE fires AND origin = 'policies'
GROUP BY ALL
