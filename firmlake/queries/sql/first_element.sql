SELECT hit_no, v.navne[1].navn AS navn FROM hits
