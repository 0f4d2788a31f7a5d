-- uses: delivered_records
SELECT record_no,
    record ->> 'name' AS name,
    record ->> 'busines_criticality' AS parent_service_classification,
    record ->> 'parent' AS parent,
    record ->> 'used_for' AS portfolio_status,
    record ->> 'operational_status' AS service_status,
    record ->> 'owned_by' AS owned_by,
    record ->> 'managed_by' AS delivery_manager,
    record ->> 'support_group' AS support_group,
    record ->> 'cost_center' AS cost_center
FROM delivered_records
WHERE endpoint = 'offerings'
