SELECT DISTINCT p.id AS role_id, c.category AS role_name, p.name AS actor_name, p.date_of_birth, p.height
FROM people p JOIN cast_credits c ON p.id = c.name_id
