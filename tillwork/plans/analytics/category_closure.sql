WITH RECURSIVE
${category_ancestors}
SELECT closure.type_id, ancestor_id, type_name AS ancestor_name, len(path) - 1 AS distance,
       parent_type_id IS NULL AS ancestor_is_root,
       EXISTS (FROM closure back WHERE back.type_id = parent_type_id AND back.ancestor_id = closure.ancestor_id)
           AS ancestor_in_ring
FROM closure JOIN product_type ON product_type.type_id = ancestor_id
