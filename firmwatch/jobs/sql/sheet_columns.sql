SELECT * FROM (VALUES
    ('own_funds', ['id', 'form_id', 'line_id', 'value', 'dates']),
    ('required_funds', ['id', 'form_id', 'line_id', 'value', 'dates']),
    ('client_counts', ['inn', 'bo_du_dep', 'clients', 'dates']),
    ('categorization', ['inn', 'category', 'dates']),
    ('company_snapshots', ['id', 'inn', 'name', 'address', 'type']),
    ('license_snapshots', ['lic_id', 'id', 'lic_type']),
    ('curator_snapshots', ['inn', 'curator', 'department', 'other_dep']),
    ('line_snapshots', ['line_id', 'line_name']),
    ('form_snapshots', ['form_id', 'version']),
    ('credit_org_snapshots', ['inn'])
) sheets (sheet, columns)
