"""Column presets of the study sample's models and reports."""

# Continuous columns clipped at their 1st and 99th percentiles.
WINSOR_COLUMNS = ["relative_size", "ln_asset", "lev", "broe", "growth",
                  "fcff", "block", "pe_ratio", "pe_time",
                  "state_over_pe_ratio"]

# Variables of the correlation table, in report order.
CORR_VARIABLES = ["car1", "car3", "car5", "lr_t1", "lr_t2", "lr_t3",
                  "pe_yes", "pe_time", "pe_united", "pe_rep",
                  "state_over_pe_ratio", "relative_size", "cashpay",
                  "ln_asset", "lev", "broe", "growth", "fcff", "block",
                  "state"]

# Controls shared by both sample models.
MODEL_CONTROLS = ["relative_size", "cashpay", "ln_asset", "lev", "broe",
                  "growth", "fcff", "block", "state"]
MODEL_FOCUS = {1: ["pe_yes"],
               2: ["pe_time", "pe_united", "pe_rep", "state_over_pe_ratio"]}
SAMPLE_OUTCOMES = ["lr_t1", "lr_t2", "lr_t3", "car1", "car3", "car5"]

# The long-run regression: outcomes, controls and the default focus.
LONG_RUN_OUTCOMES = ["lr_t0", "lr_t1", "lr_t2", "lr_t3"]
LONG_RUN_CONTROLS = ["relative_size", "ln_asset", "growth", "lev", "broe",
                     "cashpay", "ocf"]
LONG_RUN_FOCUS = ["pe_ratio"]

ONE_SAMPLE_COLUMNS = ["lr_t0", "lr_t1", "lr_t2", "lr_t3", "car1", "car3",
                      "car5"]

# Columns of the zero-filled long-run sample.
FILLED_COLUMNS = ["event_id", "indu", "year", "pe_yes", "lr_t0", "lr_t1",
                  "lr_t2", "lr_t3", "pe_ratio", "relative_size", "ln_asset",
                  "growth", "lev", "broe", "cashpay", "ocf"]

# The financial indicators scored by principal components.
INDICATORS = ["roe", "roa", "eps", "current_ratio", "quick_ratio",
              "asset_turnover", "current_asset_turnover", "asset_growth",
              "revenue_growth", "ocf_per_share"]
