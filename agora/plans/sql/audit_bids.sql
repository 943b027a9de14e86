WITH {eligible}, {audits}
SELECT rule, bid_id FROM bid_audit
