SELECT fund_id, run_id, model_family, params, cv_score, n_candidates FROM {{ranked_candidates}} WHERE place = 1
