SELECT id_prospect, if(is_new, 'insert', 'update') AS change_type,
    if(is_new, NULL, array_to_string(list_sort([name FOR name IN json_keys(to_json(present))
        IF (to_json(past) ->> name) IS DISTINCT FROM (to_json(present) ->> name)]), ','))
        AS changed_columns,
    past.prospect_status AS old_status, present.prospect_status AS new_status,
    past.cost_center AS old_cost_center, present.cost_center AS new_cost_center
FROM state_changes
