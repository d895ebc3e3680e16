SELECT * EXCLUDE (actual_cost_center, previous_cost_center, is_tlvanu_flg, is_due_to_opp_flg,
        ds_origin_lead, criteria, ds_business_model, is_foto_criteria, dh_foto_criteria,
        is_foto_criteria_online, dh_foto_criteria_online, prospect_status_closing_hist,
        abreviation_his),
    ds_business_model, is_foto_criteria, dh_foto_criteria, is_foto_criteria_online,
    dh_foto_criteria_online, prospect_status_closing_hist, abreviation_his
FROM prospect_consolidated
