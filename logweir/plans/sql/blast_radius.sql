WITH RECURSIVE edges AS (SELECT DISTINCT caller, callee FROM calls),
reached (service, dependent, hops) USING KEY (service, dependent) AS (
    SELECT callee, caller, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.service, e.caller, r.hops + 1
    FROM reached r
    JOIN edges e ON e.callee = r.dependent AND e.caller <> r.service
    ANTI JOIN recurring.reached known ON known.service = r.service AND known.dependent = e.caller
)
SELECT * FROM reached
