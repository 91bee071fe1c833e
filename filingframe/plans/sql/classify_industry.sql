SELECT code, industry FROM code_industry
