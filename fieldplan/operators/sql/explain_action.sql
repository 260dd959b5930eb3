SELECT clinic_id, disease_category, species, opportunity_ranking_within_clinic = 1 AS top_flag,
       CASE WHEN lower(action_recommendation) LIKE 'education%'
                THEN 'Strategic education priority - High opportunity + Eligible for training'
            WHEN lower(action_recommendation) LIKE '%follow%' THEN 'Tactical visit priority - Urgency-based allocation'
            ELSE 'Standard contact' END AS reason
FROM production_report
