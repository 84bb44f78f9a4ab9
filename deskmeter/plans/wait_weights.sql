-- Which unsolved status counts toward which kind of wait.
SELECT * FROM (VALUES
    ('new', 0, 1, 0),
    ('open', 0, 1, 0),
    ('pending', 1, 0, 0),
    ('hold', 0, 1, 1)
) AS weights(status, agent_wait, requester_wait, on_hold)
