-- closure: every category with each of its ancestors. A walk ends where it would repeat itself.
closure AS (
    SELECT type_id, type_id AS ancestor_id, [type_id] AS path FROM product_type
    UNION ALL
    SELECT closure.type_id, parent_type_id, list_append(path, parent_type_id)
    FROM closure JOIN product_type ON product_type.type_id = ancestor_id
    WHERE NOT list_contains(path, parent_type_id)
)
